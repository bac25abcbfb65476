"""Value formats for deserializing a topic's raw text into typed values and serializing them back."""
