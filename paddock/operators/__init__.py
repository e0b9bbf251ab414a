"""DataFrame -> DataFrame operators: season reports, careers, indices, timing, ingest, catalog, features, models."""
