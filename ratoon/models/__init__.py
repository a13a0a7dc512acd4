"""Prediction and segmentation models for planners and auditors, trained on the cluster with Spark ML or aggregations."""
