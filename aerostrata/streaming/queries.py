"""Run the streaming jobs against a directory of input tables, replayed out of order and with restarts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aerostrata import schema
from aerostrata.jobs.warehouse import Warehouse
from aerostrata.plans.layers import Layers
from aerostrata.plans.weather import format_history_for_export
from aerostrata.session import run_concurrently
from aerostrata.sources.csv import FLIGHT_FEED
from aerostrata.sources.inputs import read_archived_lines
from aerostrata.streaming import monitors
