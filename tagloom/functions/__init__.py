"""Native column expressions. All run in the JVM, with no Python UDFs."""
