"""Readers and writers: fix tables, raw CSV uploads, model presets, sinks."""
