"""Models trained on transactions using MLlib or Spark aggregations."""
