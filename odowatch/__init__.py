"""Odometer exception reporting for the electronic logs of a truck fleet, on Apache Spark."""

__version__ = "0.1.0"
