"""Entity resolution for clients and buildings across policies and spelling variants."""
