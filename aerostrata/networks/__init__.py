"""Route network analysis: airport centrality, connectivity and earliest arrivals."""
