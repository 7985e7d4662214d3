"""Writers: delimited exports, catalog tables, the event store, JDBC."""
