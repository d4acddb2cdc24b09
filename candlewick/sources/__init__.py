"""I/O for price files, exports, stored tables and scratch space."""
