"""Writers: the partitioned roll-up, CSV and message exports, and the keyed session table."""
