"""Text analysis of breed descriptions and histories, which the models only pass through."""
