"""A layered Spark warehouse that joins each flight departure to the weather at its origin airport."""
