"""Models trained on historical sales, using aggregates that do not grow with sales volume."""
