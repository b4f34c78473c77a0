"""The jobs of the panel: loads, models, checks, reports and the daily run."""
