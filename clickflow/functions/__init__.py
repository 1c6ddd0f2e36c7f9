"""Column-level building blocks: JSON field text, record rendering, text
conversion and clock arithmetic.  All are built-in Spark expressions, so they
stay inside whole-stage code generation."""
