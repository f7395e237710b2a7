"""Pipeline steps that publish tables, and the daily run that orchestrates them."""
