"""Structured Streaming jobs: ingest, archive, ETL and live aggregates.

Every job takes a checkpoint location and resumes from it after a stop.  The
``trigger`` argument is passed to ``DataStreamWriter.trigger``: the default
``{"availableNow": True}`` processes what is there and stops, which also
serves file-triggered runs; ``{"processingTime": "30 seconds"}`` runs
continuously.
"""
