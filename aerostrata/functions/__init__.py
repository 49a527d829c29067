"""Column expressions for times, schedules and weather. All are built-ins and stay inside the JVM."""
