"""Electricity-market bid analytics on Spark.

The package turns raw wholesale-market report tables into filtered, typed and
unit-enriched tables, and answers market questions over them as lazy Spark
DataFrames: merit-order bid stacks and clearing prices, supply curves, band
availability, and daily / time-of-day profiles of offers, prices, renewable
generation and demand.

Layout:
    functions/  column expressions (market-time parsing, binning, band columns)
    sources/    readers for raw tables, zip archives and multi-table report lines
    operators/  reusable DataFrame operators (rules, enrichment, forecast choice,
                band capping, merit-order stacks)
    plans/      end-to-end jobs and queries built from the operators
    streaming/  Structured Streaming forms of the filter and binning jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
