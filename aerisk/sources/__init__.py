"""Readers and writers: raw tables, CSV exports, manifests, geocode caches and snapshots."""
