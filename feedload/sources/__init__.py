"""Sources and sinks: landed feed tables, delimited files, the ODS store and JDBC."""
