"""Sales reports over the star schema and over cleaned sales lines."""
