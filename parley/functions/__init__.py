"""Column functions (``Column -> Column``) for text and features."""
