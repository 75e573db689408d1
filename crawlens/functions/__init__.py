"""Column expressions shared by the operators; all are Spark built-ins, so they stay in
whole-stage code generation and never leave the JVM."""
