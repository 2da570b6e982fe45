"""Column expressions that work in any session time zone, with ANSI mode on or off."""
