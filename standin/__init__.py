"""Spark library for estimating the sales of suppliers missing from a sales panel."""
