"""Reading and writing: input tables, JSON responses, exports, stored tables and the warehouse."""
