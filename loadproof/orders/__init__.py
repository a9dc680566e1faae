"""An audit of a separate schema (customers, orders and order lines), defined entirely in a rule file."""
