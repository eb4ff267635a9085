"""Column expressions.  All run inside the JVM (whole-stage codegen); none is a Python UDF."""
