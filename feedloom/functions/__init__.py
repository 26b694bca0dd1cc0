"""Column functions: strict JSON parsing, value normalization, fingerprints and safe names.

All of them build Spark column expressions from built-in functions, so they run inside the JVM.
"""
