"""Decoders from raw inputs (text lines, topic payloads, event envelopes) to typed rows.

Each decoder keeps one output row per input row and adds an ``error`` column, so bad
records can be counted or quarantined without stopping a query.
"""
