"""Models trained on the sales lines, using MLlib or plain aggregations."""
