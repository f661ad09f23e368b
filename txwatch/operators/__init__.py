"""DataFrame-to-DataFrame operators of the monitor; they read no clock, path or setting of their own."""
