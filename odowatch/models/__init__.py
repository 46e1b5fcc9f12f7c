"""Models trained on logs: risk, segmentation, estimation, anomaly detection and user attribution.

Functions take flagged logs (`odowatch.plans.logs.flag_logs`). Training and scoring both run on the
cluster; only coefficients and histograms of bounded size are collected.
"""
