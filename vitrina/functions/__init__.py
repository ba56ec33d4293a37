"""Column expressions: price parsing, text features, links, hashing and HTML text.

Everything here returns a ``Column`` built from Spark's native functions, so it
runs inside whole-stage code generation. The one exception is entity
decoding, an Arrow-batched pandas UDF.
"""
