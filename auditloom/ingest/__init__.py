"""Ingestion of raw envelopes into the store: validation, flattening, shared dimensions and loading."""
