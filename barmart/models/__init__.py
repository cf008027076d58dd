"""Models trained on bar data. Training runs on Spark, and only the few model parameters are collected."""
