"""wardcast: daily demand and revenue forecasting for hospital series on Spark.

Event and billing tables become regular daily series keyed by facility (and segment or
specialty); those series are profiled, turned into calendar, holiday, weather and lag
features, fitted with boosted trees, and scored against a forecast ledger.

Layout:
    sources/    table readers with declared schemas, weather payload decoding,
                snapshot writes, nightly ingest
    functions/  column expressions: calendar parts, holidays, guarded statistics
    operators/  DataFrame -> DataFrame building blocks keyed by series
    plans/      end-to-end jobs that read tables from a folder and return results
    models/     boosted-tree fitting with early stopping, model cards, scoring
    streaming/  Structured Streaming forms of the nightly count and backfill
"""

__version__ = "0.1.0"
