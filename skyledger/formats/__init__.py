"""Record formats for the airline data, and the conversions between them.

Decoders don't shuffle, so they work on both batch and streaming DataFrames. This also means they don't deduplicate
redelivered records; jobs that count records call ``distinct`` after selecting their columns.
"""
