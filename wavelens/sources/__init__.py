"""Readers and writers: archive tables, manifests, raw cells and report files."""
