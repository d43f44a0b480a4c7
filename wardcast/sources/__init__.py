"""Readers, decoders and writers of the landed tables and snapshots."""
