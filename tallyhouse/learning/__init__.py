"""Machine learning alternatives to the rule-based scores.

Training runs on Spark. Trained models are stored and versioned as regular tables, and inference
is a column expression or a join.
"""
