"""Order reconciliation, factory payables and profit reporting for marketplace sellers, on Spark."""
