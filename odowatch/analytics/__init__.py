"""Analyses that break down the exception report by account, device, event type and fault.

Functions take flagged logs (`odowatch.plans.logs.flag_logs`) and other tables as DataFrames.
"""
