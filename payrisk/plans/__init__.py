"""DataFrame-to-DataFrame plans of the payment-default domain."""
