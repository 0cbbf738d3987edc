"""Structured Streaming jobs over folders where landed files arrive.

Every job reads its folder with a declared schema, processes what has landed
with an ``availableNow`` trigger and keeps its progress in a checkpoint, so it
can be stopped and started again at any point. Sinks are idempotent: a
micro-batch replayed after a failure writes nothing twice.
"""
