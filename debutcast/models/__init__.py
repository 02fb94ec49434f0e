"""Models trained on the tables: scale, text, seasonality and typical curve shapes."""
