"""Column expressions for money, dates, text and pricing. All of them run inside the JVM."""
