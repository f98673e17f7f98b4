"""DataFrame -> DataFrame steps of the feature and scorecard workflow."""
