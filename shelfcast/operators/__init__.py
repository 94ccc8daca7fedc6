"""Domain operators: DataFrame in, DataFrame out, whole catalogue per call."""
