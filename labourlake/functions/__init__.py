"""Column expressions that implement the business rules. All of them run natively in the JVM."""
