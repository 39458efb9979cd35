"""Reading tracker exports and managing the tables they become."""
