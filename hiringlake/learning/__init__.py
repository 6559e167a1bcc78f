"""Spark ML models trained on manual labels, stated pay and technology stacks."""
