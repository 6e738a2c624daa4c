"""Aerostrata: a medallion lakehouse for airline operations data, built on open-source Apache Spark."""

__version__ = "0.1.0"
