"""Training datasets, the random forest churn model and related experiments, built on Spark ML."""
