"""DataFrame operators: cleaning, relational helpers and analyses."""
