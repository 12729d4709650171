"""Win prediction model: match states, training, evaluation and monitoring."""
