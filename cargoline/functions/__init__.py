"""Column-level building blocks: cleaning, hashing keys and calendar parts.

Every function returns a ``Column`` made of built-in Spark expressions, so it
stays inside whole-stage code generation.
"""
