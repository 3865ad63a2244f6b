"""Reading raw sources, publishing views and writing layer tables."""
