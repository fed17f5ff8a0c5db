"""Load source data into the store. Every load can be interrupted at any point and safely rerun."""
