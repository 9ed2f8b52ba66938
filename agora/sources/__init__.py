"""Reading topic envelopes and tables; writing topics."""
