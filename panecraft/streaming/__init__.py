"""Structured Streaming jobs over message feeds.

Every query reads with a declared schema, keeps its progress in a checkpoint
folder and writes through sinks that make a replayed micro-batch replace its
own output, so a restart after a stop neither loses nor repeats results.
"""
