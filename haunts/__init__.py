"""Place recommendations and graph analytics for location-based social networks, on Spark."""
