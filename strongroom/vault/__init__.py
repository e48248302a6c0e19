"""Load staged events into hubs, links and satellites, and build their SCD Type 2 history."""
