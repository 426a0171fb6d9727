"""Column expressions shared across jobs. All are evaluated natively in the JVM."""
