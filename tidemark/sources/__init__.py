"""Sources: turn landed vendor payloads, feed fetches and classifier runs into typed rows."""
