"""Query plans built from the operators: rollups, reports, the publish job, sketches and forecasts."""
