"""PySpark data marts for customer, order and web analytics, and the jobs that refresh them."""
