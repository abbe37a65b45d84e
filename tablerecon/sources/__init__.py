"""Read databases from files, catalogs and JDBC, and write sync results."""
